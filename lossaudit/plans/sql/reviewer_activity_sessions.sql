with e as (
  select modified_by_id as author_id, modified_dt as ts, ticket_id from (select distinct * from payment_versions) where modified_by_id is not null
  union all
  select modified_by_id, modified_dt, ticket_id from (select distinct * from dispute_versions) where modified_by_id is not null
  union all
  select created_by_id, created_dt, ticket_id from (select distinct * from amendment_versions) where created_by_id is not null
),
g as (
  select *, case when lag(ts) over (partition by author_id order by ts) is null
                   or epoch_us(ts) - epoch_us(lag(ts) over (partition by author_id order by ts)) > 30 * 60 * 1000000
                 then 1 else 0 end as st
  from e
),
s as (select *, sum(st) over (partition by author_id order by ts rows between unbounded preceding and current row) as sn from g)
select author_id, min(ts) as session_start, max(ts) as session_end, count(*) as n_edits, count(distinct ticket_id) as n_tickets
from s group by author_id, sn
