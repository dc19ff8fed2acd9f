with pairs as (select distinct currency_from, currency_to from fx_rates),
days as (select cast(unnest(generate_series(date '2024-01-01', date '2027-01-09', interval 1 day)) as date) as d),
miss as (
  select p.currency_from, p.currency_to, d.d as missing_date from pairs p, days d
  where not exists (select 1 from fx_rates f where f.currency_from = p.currency_from and f.currency_to = p.currency_to
                    and f.actual_date = d.d)
),
g as (select *, missing_date - cast(row_number() over (partition by currency_from, currency_to order by missing_date) as integer) as grp from miss)
select currency_from, currency_to, missing_date,
  cast(count(*) over (partition by currency_from, currency_to, grp) as integer) as gap_days
from g
