select t.id as ticket_id, lower(case
    when t.source in ('TPP', 'Hotel service') then b.supplier_code
    when t.source = 'Metasearch' then case
      when contains(b.level_2, 'metasearch') then case
        when contains(b.level_3, 'pricepeek') then 'pricepeek'
        when contains(b.level_3, 'Hound') then 'hotelhound'
        when contains(b.level_3, 'tripscan') then 'tripscan'
        when contains(b.level_3, 'roomradar') then 'roomradar'
        when contains(b.level_3, 'staycompare') then 'staycompare'
        when contains(b.level_3, 'fareowl') then 'fareowl'
        else 'other' end
      end
  end) as responsible_party
from tickets t join bookings b on b.item_id = t.order_item_id
