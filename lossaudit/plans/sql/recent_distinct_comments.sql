select ticket_id, body, last_created_dt, cast(rank as integer) as rank from (
  select *, row_number() over (partition by ticket_id order by last_created_dt desc, body asc) as rank from (
    select ticket_id, body, max(created_dt) as last_created_dt from ticket_comments
    where is_active = true and body is not null group by ticket_id, body)) where rank <= 3
