with alternative as (
  select * from bookings
  where contract_id in (9001, 9002, 9003, 9004)
    and cast(created_at as date) between date '2024-01-01' and date '2027-01-09'
    and booking_status = 'completed' and legal_cell = 'global'
    and (parent_item_id is null or parent_link_deleted = true)
),
candidate as (
  select a.item_id, o.item_id as original_item_id, max(t.created_dt) as reported, max_by(t.id, (t.created_dt, t.id)) as ticket_id,
    any_value(abs(a.arrival_date - o.arrival_date) + abs(a.departure_date - o.departure_date)) as day_diff
  from alternative a
  join bookings o on o.order_id <> a.order_id and o.country_name = a.country_name
    and (o.contract_id is null or o.contract_id not in (9001, 9002, 9003, 9004))
    and o.arrival_date < a.departure_date and a.arrival_date < o.departure_date
  join tickets t on t.order_item_id = o.item_id and t.category in ('Incident', 'Complaint') and t.created_dt < a.created_at
  group by a.item_id, o.item_id
),
ranked as (
  select *, row_number() over (partition by item_id order by day_diff, reported desc, original_item_id) as place,
    count(*) over (partition by item_id, day_diff) as n
  from candidate
)
select a.item_id, r.original_item_id, r.ticket_id, cast(r.day_diff as integer) as day_diff, coalesce(r.n, 0) as n_equal
from alternative a left join ranked r on r.item_id = a.item_id and r.place = 1
