with v as (
  select 'payment_versions' as source, version_created_at, modified_dt from (select distinct * from payment_versions)
  union all
  select 'ticket_versions', version_created_at, modified_dt from (select distinct * from ticket_versions)
  union all
  select 'dispute_versions', version_created_at, modified_dt from (select distinct * from dispute_versions)
)
select source, cast(version_created_at as date) as day, count(*) as n_versions,
  count(case when (epoch_us(version_created_at) - epoch_us(modified_dt)) / 3.6e9 > 24 then 1 end) as n_late,
  max((epoch_us(version_created_at) - epoch_us(modified_dt)) / 3.6e9) as max_lag_hours
from v group by source, day
