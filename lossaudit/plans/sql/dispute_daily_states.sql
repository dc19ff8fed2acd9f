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
cal as (select cast(unnest(generate_series(date '2024-07-01', date '2027-01-09', interval 1 day)) as date) as dt),
nx as (select *, coalesce(lead(day) over (partition by generation, dispute_id order by day), date '2027-01-10') as next_dt from norm),
days as (
  select nx.generation, nx.dispute_id, cal.dt, nx.ticket_id, nx.is_active, nx.status_general, nx.sum_usd, nx.party_type,
         nx.party_name, nx.day as state_day
  from nx join cal on cal.dt >= nx.day and cal.dt < nx.next_dt
)
select generation, dispute_id, dt, ticket_id, is_active, status_general, sum_usd, party_type, party_name from days
