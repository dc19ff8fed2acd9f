with closed as (select id as ticket_id, order_item_id, source from tickets where product = 'Hotel' and category in ('Incident', 'Complaint') and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'),
cur as (select * from (select *, row_number() over (partition by generation, dispute_id
          order by modified_dt desc, version_created_at desc, is_active desc nulls last, ticket_id desc) as rn
        from dispute_versions where generation = 1) where rn = 1),
act as (select distinct ticket_id from cur where is_active = true)
select k.ticket_id, a.ticket_id is not null as has_dispute
from closed k left join act a on a.ticket_id = k.ticket_id
