select ticket_id, amendment_id, order_item_id, amount_buy, amount_sell, supplier_penalty, is_synced, created_dt,
       supplier_penalty is not null as has_penalty, amount_buy is not null as has_ora_buy
from (select * from (select *, row_number() over (partition by ticket_id order by created_dt desc, amendment_id desc) as rn from amendment_versions where coalesce(is_row_deleted, false) = false) where rn = 1)
