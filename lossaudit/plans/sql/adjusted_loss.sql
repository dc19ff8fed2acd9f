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
),
g as (
  select dt, party_type, party_name, count(distinct (generation, dispute_id)) as n,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Refunded' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as refunded,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Not refunded' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as rejected
  from days where is_active = true and sum_usd is not null group by dt, party_type, party_name
),
rates as (
  select dt, party_type, party_name, n, rate, 1.96 * sqrt(cast(rate as double) * (1 - cast(rate as double)) / n) as moe
  from (select *, cast(case when refunded + rejected = 0 then 0 else round(cast(cast(refunded / (refunded + rejected) as varchar) as decimal(38,18)), 3) end as decimal(30,3)) as rate from g)
  where n > 30 and 1.96 * sqrt(cast(rate as double) * (1 - cast(rate as double)) / n) < 0.1
),
expo as (
  select d.ticket_id, d.dt,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Refunded' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as refunded_usd,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Pending' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as pending_usd,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Not refunded' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as rejected_usd,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Frozen' then sum_usd end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as frozen_usd,
    cast(round(cast(cast(coalesce(sum(case when status_general = 'Pending' then sum_usd * cast(1 - coalesce(r.rate, cast(0.65 as decimal(30,3))) as double) end), 0) as varchar) as decimal(38,18)), 2) as decimal(30,2)) as pending_adj_usd
  from days d left join rates r on r.dt = d.state_day and r.party_type is not distinct from d.party_type
                                and r.party_name is not distinct from d.party_name
  where d.is_active = true
  group by d.ticket_id, d.dt
),
coll as (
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
),
iv as (select *, coalesce(lead(day) over (partition by ticket_id order by day), date '2027-01-10') as next_dt from daily),
scope as (select id as ticket_id, order_item_id from tickets where is_active = true and category in ('Warning', 'Incident', 'Complaint')
          and cast(created_dt as date) between date '2024-07-01' and date '2027-01-09'),
st as (
  select iv.*, b.departure_date,
    lower(case when iv.source in ('TPP', 'Hotel service') then b.supplier_code
         when iv.source = 'Metasearch' then case when contains(b.level_2, 'metasearch') then case
            when contains(b.level_3, 'pricepeek') then 'pricepeek' when contains(b.level_3, 'Hound') then 'hotelhound'
            when contains(b.level_3, 'tripscan') then 'tripscan' when contains(b.level_3, 'roomradar') then 'roomradar'
            when contains(b.level_3, 'staycompare') then 'staycompare' when contains(b.level_3, 'fareowl') then 'fareowl'
            else 'other' end end end) as responsible_party,
    greatest(iv.compensation_date, b.departure_date) as anchor
  from iv join scope s on s.ticket_id = iv.ticket_id left join bookings b on b.item_id = s.order_item_id
),
best as (
  select dt, party_name, rate from (
    select *, row_number() over (partition by dt, party_name order by n desc, party_type asc nulls last) as rk from rates
  ) where rk = 1
),
str as (
  select st.*, case when st.source in ('TPP', 'Hotel service', 'Metasearch') then coalesce(b.rate, 0.65) else 0 end as r
  from st left join best b on b.dt = st.day and b.party_name = st.responsible_party
),
dense as (
  select str.*, cal.dt as d from str join cal on cal.dt >= str.day and cal.dt < str.next_dt
)
select x.ticket_id, x.d as dt, x.losses_usd as loss_usd,
  cast(round(case when x.source in ('TPP', 'Hotel service', 'Metasearch') and x.losses_usd > 0 then
      case when e.ticket_id is null then
             case when x.anchor is not null and date_diff('day', x.anchor, x.d) <= 14 then x.losses_usd * (1 - x.r)
                  else x.losses_usd end
           else case when e.pending_usd > 0 then x.payout_usd - (e.pending_usd - e.pending_adj_usd + x.saved_usd + e.refunded_usd)
                     else x.losses_usd end end
    else x.losses_usd end, 2) as decimal(30,2)) as adjusted_usd,
  e.ticket_id is not null as has_dispute
from dense x left join expo e on e.ticket_id = x.ticket_id and e.dt = x.d
