with closed as (select id as ticket_id, order_item_id, source from tickets where product = 'Hotel' and category in ('Incident', 'Complaint') and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'),
blames as (
  select distinct k.ticket_id from closed k
  join tickets o on o.order_item_id = k.order_item_id and o.id <> k.ticket_id and coalesce(o.status <> 'Terminated', true)
  where (o.category = 'Bug report' and o.source = 'TPP')
     or (o.category = 'Mismatch report' and o.outcome in ('No mismatch on our side', 'No API mismatch on our side'))
)
select k.ticket_id,
  case when k.source in ('TPP', 'Hotel service', 'Metasearch') then k.source
       when k.source is null then 'Empty'
       when b.ticket_id is not null then 'TPP' else 'Own fault' end as fault
from closed k left join blames b on b.ticket_id = k.ticket_id
