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

), p as (
  select source_file, 'blank ticket_id' as problem from l where coalesce(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
  union all select source_file, 'bad ticket_id' from l where coalesce(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> '' and not regexp_full_match(coalesce(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ''), '[0-9]+')
  union all select source_file, 'blank state_date' from l where coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
  union all select source_file, 'bad state_date' from l where coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> ''
      and coalesce(try_strptime(case when regexp_full_match(coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') end, '%Y-%m-%d'),
                   try_strptime(case when regexp_full_match(coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ''), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') then coalesce(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') end, '%d.%m.%Y')) is null
  union all select source_file, 'blank ticket_link' from l where coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = ''
  union all select source_file, 'unknown link host' from l where coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> ''
      and not starts_with(coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ''), 'https://crm-ru.example.test/') and not starts_with(coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ''), 'https://crm.example.test/')
  union all select source_file, 'dop_check not true' from l where coalesce(regexp_replace(dop_check, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') <> '' and lower(coalesce(regexp_replace(dop_check, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')) <> 'true'
)
select source_file, problem, count(*) as n_rows from p group by source_file, problem
