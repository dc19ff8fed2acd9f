with coll as (
  select ticket_id, version_id, modified_dt, compensation_sum, losses_sum, provider_refund_sum, is_active, source from (
    select *, row_number() over (partition by ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source
                                 order by modified_dt, version_id) as rn
    from ticket_versions
  ) where rn = 1
),
lastv as (
  select * from (select *, cast(modified_dt as date) as day,
    row_number() over (partition by ticket_id, cast(modified_dt as date) order by modified_dt desc, version_id desc) as rn2 from coll)
  where rn2 = 1
),
full_v as (select * from (select *, row_number() over (partition by version_id) as rv from ticket_versions) where rv = 1),
daily as (
  select l.ticket_id, l.day,
    cast(round(coalesce(f.compensation_sum * f.compensation_rate, 0) / u.avg_rate, 2) as decimal(30,2)) as payout_usd,
    cast(round(coalesce(f.losses_sum * coalesce(round(f.losses_rate, 2), 1), 0) / u.avg_rate, 2) as decimal(30,2)) as losses_usd,
    cast(round(coalesce(f.provider_refund_sum * f.provider_refund_rate, 0) / u.avg_rate, 2) as decimal(30,2)) as saved_usd,
    f.is_active, f.source, cast(f.compensation_date as date) as compensation_date
  from lastv l join full_v f on f.version_id = l.version_id
  join fx_rates u on u.actual_date = coalesce(cast(f.compensation_date as date), cast(f.created_dt as date))
   and u.currency_from = 'USD' and u.currency_to = 'RUB'
)
select * from daily
