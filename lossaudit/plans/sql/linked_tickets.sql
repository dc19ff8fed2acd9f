select a.id as ticket_id, b.id as linked_ticket_id, a.order_item_id, b.category as linked_category, b.source as linked_source
from tickets a join tickets b on b.order_item_id = a.order_item_id and b.id <> a.id
where a.order_item_id is not null and coalesce(b.status <> 'Terminated', true)
