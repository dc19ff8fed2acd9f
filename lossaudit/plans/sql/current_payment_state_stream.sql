select payment_id, ticket_id, row_version_id, modified_by_id, modified_dt, version_created_at,
       compensation_type, payment_type, payment_method, payment_party_type, paid_currency,
       received_currency, paid_sum, received_sum, paid_currency_rate, received_currency_rate,
       is_active, is_dispute, is_business_decision
from (
  select *, row_number() over (partition by payment_id order by modified_dt desc, row_version_id desc) as rn
  from payment_versions
) where rn = 1
