select item_id, order_id, cast(created_at as date) as created_date, arrival_date, departure_date,
  cast(round(amount_sell_usd, 2) as decimal(18,2)) as amount_sell_usd, booking_status, hotel_id, supplier_code,
  partner_oid, contract_id
from bookings
where contract_id in (9001, 9002, 9003, 9004)
  and cast(created_at as date) between date '2024-01-01' and date '2027-01-09'
  and booking_status = 'completed' and legal_cell = 'global'
  and (parent_item_id is null or parent_link_deleted = true)
