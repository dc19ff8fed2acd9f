with closed as (select id as ticket_id, order_item_id, source from tickets where product = 'Hotel' and category in ('Incident', 'Complaint') and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'),
cur as (select * from (select * from (select *, row_number() over (partition by payment_id order by modified_dt desc, row_version_id desc) as rn from payment_versions) where rn = 1) where is_active = true and payment_type is not null
        and payment_type not in ('Loyalty points', 'Promo compensation'))
select p.ticket_id, min(p.payment_id) as transit_payment_id
from cur p
join closed k on k.ticket_id = p.ticket_id
join bookings b on b.item_id = k.order_item_id
where p.compensation_type = 'Money paid' and p.paid_sum <= b.amount_sell
  and exists (select 1 from cur r where r.ticket_id = p.ticket_id and r.compensation_type = 'Money received'
              and r.received_sum = p.paid_sum)
group by p.ticket_id
