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
select ticket_id, state_date, log, com, source_file, row_no, n_rows from (
  select cast(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint) as ticket_id, state_date, log, com, source_file, row_no,
    count(*) over (partition by cast(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint)) as n_rows,
    row_number() over (partition by cast(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint)
      order by case when (coalesce(regexp_replace(log, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then 1 else 0 end, cast(coalesce(try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%Y-%m-%d'), try_strptime(case when regexp_full_match(regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') then regexp_replace(state_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') end, '%d.%m.%Y')) as date) asc nulls last, source_file, row_no) as rn
  from l where coalesce(regexp_full_match(regexp_replace(ticket_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]+'), false)
) where rn = 1
