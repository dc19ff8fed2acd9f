with closed as (select id as ticket_id, order_item_id, source from tickets where product = 'Hotel' and category in ('Incident', 'Complaint') and resolve_dt >= timestamp '2024-01-01' and resolve_dt < timestamp '2027-01-10'),
recent as (select ticket_id, body, last_created_dt, cast(rank as integer) as rank from (
  select *, row_number() over (partition by ticket_id order by last_created_dt desc, body asc) as rank from (
    select ticket_id, body, max(created_dt) as last_created_dt from ticket_comments
    where is_active = true and body is not null group by ticket_id, body)) where rank <= 3),
marked as (
  select r.ticket_id as report_id, bool_or(
      contains(lower(body), 'no claim to the supplier') or contains(lower(body), 'do not open a dispute')
      or contains(lower(body), 'no dispute needed') or contains(lower(body), 'our own mistake')
      or contains(lower(body), 'не выставлять претензию') or contains(lower(body), 'без претензии к поставщику')
      or contains(lower(body), 'ошибка на нашей стороне') or contains(lower(body), 'no dispute')) as marked
  from recent r join tickets t on t.id = r.ticket_id and t.category = 'Bug report' and t.status <> 'Terminated'
  group by r.ticket_id
),
per as (
  select k.ticket_id, bool_and(m.marked) as all_marked
  from closed k join tickets br on br.order_item_id = k.order_item_id and br.id <> k.ticket_id
  join marked m on m.report_id = br.id
  group by k.ticket_id
)
select k.ticket_id, coalesce(p.all_marked, false) as no_dispute from closed k left join per p on p.ticket_id = k.ticket_id
