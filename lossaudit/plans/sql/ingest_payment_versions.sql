select v.*, cast(v.modified_dt as date) as modified_date
from (select distinct * from payment_versions) v
join tickets t on t.id = v.ticket_id
where v.modified_dt >= t.created_dt
