select id as ticket_id,
  coalesce(owner_team ilike '%additional%' or owner_team ilike '%extra%' or owner_team ilike '%modi%', false) as is_modi,
  coalesce((owner_team ilike '%additional%' or owner_team ilike '%extra%' or owner_team ilike '%modi%')
    and subtype in ('Rate discrepancy', 'Payment discrepancy') and source in ('Partner', 'Guest', 'Client')
    and cause in ('Incorrect booking data', 'Autocancel', 'API-integration', 'Duplicate booking'), false) as log_ok
from tickets
