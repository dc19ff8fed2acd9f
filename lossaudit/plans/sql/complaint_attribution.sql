with found as (
  select t.id, arg_min(r.party, r.id) as party
  from tickets t join complaint_rules r on r.type = t.type and r.cause = t.cause
    and (r.subtype is null or r.subtype = t.subtype) and (r.source is null or r.source = t.source)
  where t.category = 'Complaint' group by t.id
)
select t.id as ticket_id, t.type, t.subtype, t.source, t.cause, b.brand_name as brand,
  case when f.party is null then t.source
       when f.party <> 'Customer' then f.party || ' (Complaint)'
       when b.brand_name in ('Tripnest', 'Tripnest Pro', 'Roamly') then 'Guest (Complaint)' else 'Partner (Complaint)' end as attributed_source
from tickets t left join bookings b on b.item_id = t.order_item_id left join found f on f.id = t.id
where t.category = 'Complaint'
