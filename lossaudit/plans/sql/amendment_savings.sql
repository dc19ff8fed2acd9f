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
a as (
  select * from (
    select x.*, row_number() over (partition by x.ticket_id order by x.created_dt desc, x.amendment_id desc) as rn
    from amendment_versions x join win w on w.ticket_id = x.ticket_id
    where x.created_by_id = 104242 and coalesce(x.is_row_deleted, false) = false
      and cast(x.created_dt as date) between w.window_start and w.window_end
  ) where rn = 1
)
select a.ticket_id, a.amendment_id, cast(round(case
    when a.supplier_penalty = 0 then b.amount_buy
    when a.supplier_penalty is not null then b.original_amount_buy - a.supplier_penalty
    when a.amount_buy is not null and a.amount_buy <> 0 then b.original_amount_buy - a.amount_buy
    else 0 end * f.avg_rate, 2) as decimal(30,2)) as saving_usd
from a left join bookings b on b.item_id = a.order_item_id
left join fx_rates f on f.actual_date = cast(a.created_dt as date) and f.currency_from = b.currency_code and f.currency_to = 'USD'
