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
  from l where coalesce(regexp_full_match(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]+'), false) and cast(coalesce(try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%Y-%m-%d'), try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%d.%m.%Y')) as date) is not null and case when (coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then null when starts_with(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'https://crm-ru.example.test/') then 'ru' when starts_with(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'https://crm.example.test/') then 'global' end is not null
    -- a filled dop_check is either 'true', which drops the row, or a problem
    and coalesce(regexp_replace(dop_check, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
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
moved as (
  select l.payment_id, l.ticket_id, b.modified_by_id as base_by, b.modified_dt as base_dt,
    case when l.is_active = false then 0 else coalesce(l.paid_sum, 0) * coalesce(l.paid_currency_rate, 1)
      - coalesce(l.received_sum, 0) * coalesce(l.received_currency_rate, 1) end
    - coalesce(b.paid_sum, 0) * coalesce(b.paid_currency_rate, 1) + coalesce(b.received_sum, 0) * coalesce(b.received_currency_rate, 1) as change
  from last l left join base b on b.payment_id = l.payment_id
)
select kind, team, count(*) as n_payments, count(distinct ticket_id) as n_tickets,
  cast(sum(change) as decimal(38,8)) as net_rub, cast(sum(abs(change)) as decimal(38,8)) as gross_rub
from (
  select ticket_id, change, case when base_dt is null then 'missing' else 'changed' end as kind,
    (select lower(regexp_replace(max_by({'name': a.team_name}, a.team_start_at).name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))
     from agent_teams a where a.agent_id = base_by and a.team_start_at <= base_dt) as team
  from moved where change <> 0
)
group by kind, team
