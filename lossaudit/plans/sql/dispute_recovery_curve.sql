with norm as (
  select d.generation, d.dispute_id, d.day, d.ticket_id, d.is_active,
    case when contains(lower(d.status), 'pending') then 'Pending' else d.status end as status_general,
    case when d.currency = 'USD' then cast(d.amount as double)
         else cast(d.amount as double) * cast(d.amount_rate as double) / cast(u.avg_rate as double) end as sum_usd,
    case when d.refunded_by = 'Guest' then 'Partner' else d.refunded_by end as party_type,
    coalesce(case when d.generation = 1 then lower(coalesce(d.refunded_by_name, p.code)) else lower(d.refunded_by_name) end, 'undefined') as party_name
  from (
    select *, cast(modified_dt as date) as day,
      row_number() over (partition by generation, dispute_id, cast(modified_dt as date)
                         order by modified_dt desc, version_created_at desc, is_active desc nulls last,
                                  amount desc nulls last, status desc nulls last) as rn
    from dispute_versions
  ) d
  join fx_rates u on u.actual_date = d.day and u.currency_from = 'USD' and u.currency_to = 'RUB'
  left join providers p on p.id = d.provider_id
  where d.rn = 1
),
each as (
  select generation, dispute_id, min(day) as begins, min(day) filter (status_general in ('Refunded', 'Not refunded', 'Cancelled')) as ends
  from norm where day <= date '2027-01-09' group by generation, dispute_id
),
outcome as (
  select f.party_type, trim(f.party_name) as party_name, f.sum_usd as usd, coalesce(e.ends, date '2027-01-09') - e.begins as age,
    e.ends is not null as ended, coalesce(z.status_general = 'Refunded', false) as refunded
  from each e
  join norm f on f.generation = e.generation and f.dispute_id = e.dispute_id and f.day = e.begins
  left join norm z on z.generation = e.generation and z.dispute_id = e.dispute_id and z.day = e.ends
  where f.sum_usd > 0 and (select n.is_active from norm n where n.generation = e.generation and n.dispute_id = e.dispute_id
                           and n.day <= date '2027-01-09' order by n.day desc limit 1)
),
ages as (
  select a.party_type, a.party_name, a.age,
    sum(o.usd) as n, sum(o.usd) filter (o.age = a.age and o.refunded) as r, sum(o.usd) filter (o.age = a.age and o.ended) as e
  from (select distinct party_type, party_name, age from outcome) a
  join outcome o on o.party_type is not distinct from a.party_type and o.party_name = a.party_name and o.age >= a.age
  group by all
),
curve as (
  select a.party_type, a.party_name, a.age, any_value(coalesce(a.r, 0) / a.n) as r, any_value(coalesce(a.e, 0) / a.n) as e,
    coalesce(product(1 - coalesce(b.e, 0) / b.n), 1) as s
  from ages a left join ages b on b.party_type is not distinct from a.party_type and b.party_name = a.party_name and b.age < a.age
  group by all
)
select p.party_type, p.party_name, d.days, p.n_disputes, coalesce(sum(c.s * c.r), 0) as refunded_share, coalesce(sum(c.s * c.e), 0) as ended_share
from (select party_type, party_name, count(*) as n_disputes from outcome group by all) p
cross join (select unnest([14, 30, 60, 90, 180]) as days) d
left join curve c on c.party_type is not distinct from p.party_type and c.party_name = p.party_name and c.age <= d.days
group by all
