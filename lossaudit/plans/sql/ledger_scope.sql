select id as ticket_id, category, created_dt, order_item_id from tickets
where is_active = true and category in ('Warning', 'Incident', 'Complaint')
  and cast(created_dt as date) between date '2024-07-01' and date '2027-01-09'
