select id as ticket_id, order_item_id, category, status, source, resolve_dt
from tickets
where product = 'Hotel' and category in ('Incident', 'Complaint')
  and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'
