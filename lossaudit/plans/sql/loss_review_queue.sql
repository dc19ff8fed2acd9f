with summary as (
with closed as (
    select id as ticket_id from tickets
    where product = 'Hotel' and category in ('Incident', 'Complaint')
      and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'
  ), cur as (
    select * from (
      select *, row_number() over (partition by payment_id order by modified_dt desc, row_version_id desc) as rn
      from payment_versions
    ) where rn = 1
  ), pay as (
    select c.ticket_id, c.compensation_type,
           round(abs(case when c.compensation_type = 'Money paid' then c.paid_sum else c.received_sum end * f.avg_rate), 2) as usd
    from cur c
    join closed k on k.ticket_id = c.ticket_id
    left join fx_rates f
      on f.actual_date = cast(c.modified_dt as date) and f.currency_to = 'USD'
     and f.currency_from = case when c.compensation_type = 'Money paid' then c.paid_currency else c.received_currency end
    where c.payment_type is not null and c.payment_type not in ('Loyalty points', 'Promo compensation')
      and ((c.compensation_type = 'Money paid' and c.paid_sum > 0)
           or (c.compensation_type = 'Money received' and c.received_sum > 0))
  ), sums as (
    select ticket_id,
           coalesce(sum(case when compensation_type = 'Money paid' then usd end), 0) as payout,
           coalesce(sum(case when compensation_type = 'Money received' then usd end), 0) as refund
    from pay group by ticket_id
  ), amended as (
    select distinct a.ticket_id from amendment_versions a join closed k on k.ticket_id = a.ticket_id
    where coalesce(a.is_row_deleted, false) = false
      and (a.amount_buy is not null or a.amount_sell is not null or a.supplier_penalty is not null)
  ), keys as (select ticket_id from sums union select ticket_id from amended)
  select k.ticket_id,
         cast(coalesce(s.payout, 0) as decimal(30,2)) as payout,
         cast(coalesce(s.refund, 0) as decimal(30,2)) as refund,
         cast(coalesce(s.payout, 0) - coalesce(s.refund, 0) as decimal(30,2)) as losses
  from keys k left join sums s on s.ticket_id = k.ticket_id
  
)
select ticket_id, losses, tier,
       cast(row_number() over (order by tier, case when tier = 1 then -losses else losses end, ticket_id) as integer) as queue_pos
from (
  select ticket_id, losses, case when losses >= 500 then 1 when losses <= -50 then 2 end as tier from summary
) where tier is not null
