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
v as (
  select *, coalesce(pv.paid_sum, 0) * coalesce(pv.paid_currency_rate, 1) - coalesce(pv.received_sum, 0) * coalesce(pv.received_currency_rate, 1) as value,
    coalesce(modified_by_id = 104242, false) as is_rev,
    row_number() over (partition by payment_id order by modified_dt, row_version_id) as ord
  from pv
),
g as (
  select *, sum(case when is_rev and not coalesce(prev_rev, false) then 1 else 0 end)
              over (partition by payment_id order by ord rows between unbounded preceding and current row) as run_no
  from (select *, lag(is_rev) over (partition by payment_id order by ord) as prev_rev from v)
),
e as (
  select * from (select *, row_number() over (partition by payment_id order by ord desc) as rn from g where is_rev) where rn = 1
),
s as (select g.payment_id, min(g.ord) as run_start from g join e on e.payment_id = g.payment_id and g.run_no = e.run_no
      where g.is_rev group by g.payment_id),
b as (
  select * from (
    select g.payment_id, g.value, row_number() over (partition by g.payment_id order by g.ord desc) as rn
    from g join s on s.payment_id = g.payment_id
    where g.ord < s.run_start and g.modified_by_id is not null and not g.is_rev
  ) where rn = 1
)
select e.payment_id, e.ticket_id, cast(e.value - coalesce(b.value, 0) as decimal(38,8)) as delta_rub
from e left join b on b.payment_id = e.payment_id
