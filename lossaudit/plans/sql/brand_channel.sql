with c as (
  select item_id, brand_name,
    case when booking_source is null then null when contains(lower(booking_source), 'api') then 'api' else 'retail' end as channel
  from bookings
)
select item_id, channel,
  case when brand_name = 'Tripnest' and channel = 'api' then 'Tripnest API'
       when brand_name = 'Tripnest' and channel = 'retail' then 'Tripnest Retail'
       when brand_name = 'Roamly' and channel = 'api' then 'Roamly API'
       when brand_name = 'Roamly' and channel = 'retail' then 'Roamly Retail'
       when brand_name = 'Staybird' and channel = 'api' then 'Staybird API'
       when brand_name = 'Staybird' and channel = 'retail' then 'Staybird Retail'
       when brand_name = 'Guestora' and channel = 'api' then 'Guestora API'
       when brand_name = 'Guestora' and channel = 'retail' then 'Guestora Retail'
       else 'Other' end as brand_label
from c
