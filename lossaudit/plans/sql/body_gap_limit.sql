with ds as (select * from (
with cohort as (select * from (
with l as (
with r as (
  select *,
    coalesce(state_date, resolve_date) as sd,
    coalesce(com, comm) as cm,
    case when ticket_link is not null and regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> '' then ticket_link
         else nullif(regexp_extract(ticket_link_formula, '(?i)=HYPERLINK\(\s*"([^"]*)"', 1), '') end as link
  from review_exports
  where not starts_with(split_part(source_file, '/', -1), '~$')
)
select source_file, row_no, split_part(source_file, '/', 2) as period, split_part(source_file, '/', 3) as category,
       ticket_id, sd as state_date, link as ticket_link, log, cm as com, dop_check, min_weekly_change_counter
from r
where not (coalesce(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
       and coalesce(regexp_replace(link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
       and coalesce(regexp_replace(log, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
       and coalesce(regexp_replace(cm, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
       and coalesce(regexp_replace(dop_check, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '')

)
select ticket_id, cast(coalesce(try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%Y-%m-%d'), try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%d.%m.%Y')) as date) as state_date, log, com, case when (coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then null when starts_with(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'https://crm-ru.example.test/') then 'ru' when starts_with(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'https://crm.example.test/') then 'global' end as db_type from (
  select cast(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint) as ticket_id, state_date, log, com, ticket_link,
    row_number() over (partition by cast(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint)
      order by case when (coalesce(regexp_replace(log, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then 1 else 0 end, cast(coalesce(try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%Y-%m-%d'), try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%d.%m.%Y')) as date) asc nulls last, source_file, row_no) as rn
  from l where period = '2026_q2' and coalesce(regexp_full_match(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]+'), false) and not coalesce(lower(regexp_replace(dop_check, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = 'true', false)
) where rn = 1

)),
win as (
  select ticket_id, state_date, cast(date_trunc('week', state_date) as date) as window_start,
         cast(date_trunc('week', state_date) as date) + 27 as window_end,
         case when (coalesce(regexp_replace(log, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then 0 else 1 end as is_checked
  from cohort
),
pv as (
  select distinct p.* from payment_versions p join win w on w.ticket_id = p.ticket_id
  where p.payment_type is not null and p.payment_type not in ('Loyalty points', 'Promo compensation')
),
pvw as (select p.*, w.window_start, w.window_end from pv p join win w on w.ticket_id = p.ticket_id),
last as (
  select * from (
    select *, row_number() over (partition by payment_id order by modified_dt desc, row_version_id desc) as rn
    from pvw where modified_by_id = 104242 and cast(modified_dt as date) between window_start and window_end
  ) where rn = 1
),
base as (
  select * from (
    select o.*, row_number() over (partition by o.payment_id order by o.modified_dt desc, o.row_version_id desc) as rn2
    from pv o join last l on l.payment_id = o.payment_id
    where o.modified_by_id is not null and o.modified_by_id <> 104242 and o.modified_dt < l.modified_dt
  ) where rn2 = 1
),
per as (
  select l.ticket_id,
    case when l.is_active = false then 0 else coalesce(l.paid_sum, 0) * coalesce(l.paid_currency_rate, 1) end - coalesce(coalesce(b.paid_sum, 0) * coalesce(b.paid_currency_rate, 1), 0) as dp,
    -(case when l.is_active = false then 0 else coalesce(l.received_sum, 0) * coalesce(l.received_currency_rate, 1) end - coalesce(coalesce(b.received_sum, 0) * coalesce(b.received_currency_rate, 1), 0)) as dr
  from last l left join base b on b.payment_id = l.payment_id
),
d as (select ticket_id, sum(dp) as paid_delta_rub, sum(dr) as received_delta_rub from per group by ticket_id),
dl as (
  select * from (
    select dv.*, row_number() over (partition by dv.dispute_id order by dv.modified_dt desc, dv.version_created_at desc,
                                   dv.is_active desc nulls last, dv.amount desc nulls last) as rn
    from dispute_versions dv join win w on w.ticket_id = dv.ticket_id
    where dv.generation = 1 and dv.modified_by_id = 104242 and cast(dv.modified_dt as date) between w.window_start and w.window_end
  ) where rn = 1
),
r as (select ticket_id, sum(-amount * coalesce(amount_rate, 1)) as recovered_rub from dl
      where status = 'Refunded' and is_active = true and amount is not null group by ticket_id),
mm as (
  select x.ticket_id, count(distinct x.mail_id) as n from mail_messages x join win w on w.ticket_id = x.ticket_id
  where x.created_by_id = 104242 and (contains(lower(x.subject), 'reconciliation') or contains(lower(x.subject), 'do not pay hotel'))
    and cast(x.created_dt as date) between w.window_start and w.window_end
  group by x.ticket_id
),
ons as (
  select * from (
    select p.*, lag(is_dispute) over (partition by payment_id order by modified_dt, row_version_id) as prev from pvw p
  ) where is_dispute = true and not coalesce(prev, false)
    and modified_by_id = 104242 and cast(modified_dt as date) between window_start and window_end
),
fl as (
  select l.ticket_id, sum(coalesce(l.paid_sum, 0) * coalesce(l.paid_currency_rate, 1)) as s from last l
  where l.payment_id in (select payment_id from ons) and l.is_dispute = true and l.is_active = true group by l.ticket_id
),
j as (
  select c.ticket_id, c.state_date, c.log, c.com, w.is_checked, u.avg_rate as u,
    round(coalesce(d.paid_delta_rub / u.avg_rate, 0) + coalesce(d.received_delta_rub / u.avg_rate, 0)
          + coalesce(r.recovered_rub / u.avg_rate, 0), 2) as net,
    mm.n as n_mails, b.amount_sell_usd, fl.s as dispute_rub
  from cohort c join win w on w.ticket_id = c.ticket_id
  left join fx_rates u on u.actual_date = c.state_date and u.currency_from = 'USD' and u.currency_to = 'RUB'
  left join d on d.ticket_id = c.ticket_id left join r on r.ticket_id = c.ticket_id
  left join mm on mm.ticket_id = c.ticket_id left join fl on fl.ticket_id = c.ticket_id
  left join tickets t on t.id = c.ticket_id left join bookings b on b.item_id = t.order_item_id
  where c.db_type in ('global', 'ru')
)
select ticket_id, state_date, log, com, cast(is_checked as integer) as is_checked,
  cast(net as decimal(30,2)) as net, cast(abs(net) as decimal(30,2)) as gross,
  cast(case when abs(net) > 0 then 1 else 0 end as integer) as is_error,
  cast(case when n_mails is not null then 1 else 0 end as integer) as is_mail,
  cast(case when n_mails is not null then round(amount_sell_usd, 2) end as decimal(30,2)) as mail_sum,
  cast(case when dispute_rub is not null then 1 else 0 end as integer) as is_dispute,
  cast(round(dispute_rub / u, 2) as decimal(30,2)) as dispute_sum
from j

)),
v as (
  select 'gross' as measure, ticket_id, gross as value from ds where gross > 0
  union all select 'mail_sum', ticket_id, mail_sum from ds where mail_sum > 0
  union all select 'dispute_sum', ticket_id, dispute_sum from ds where dispute_sum > 0
),
o as (
  select measure, value, row_number() over (partition by measure order by value desc, ticket_id) as pos,
         lead(value) over (partition by measure order by value desc, ticket_id) as nxt
  from v
),
names as (select unnest(['gross', 'mail_sum', 'dispute_sum']) as measure),
g as (
  select *, coalesce(sum(case when coalesce(value >= 2 * nxt, false) then 1 else 0 end)
             over (partition by measure order by pos rows between unbounded preceding and 1 preceding), 0) as grp
  from o
),
gs as (select measure, grp, count(*) as cnt, max(value) as hi from g group by measure, grp),
body as (select measure, grp as body_grp from (
  select *, row_number() over (partition by measure order by cnt desc, grp desc) as rn from gs) where rn = 1),
l as (
  select gs.measure, sum(cnt) as n_values, coalesce(sum(case when grp < body_grp then cnt end), 0) as n_above,
         max(case when grp = body_grp then hi end) as lim
  from gs join body using (measure) group by gs.measure
),
lim as (
  select n.measure, coalesce(l.n_values, 0) as n_values, coalesce(l.n_above, 0) as n_above,
         cast(case when l.n_above > 0 then l.lim end as decimal(30,2)) as "limit"
  from names n left join l on l.measure = n.measure
)
select * from lim
