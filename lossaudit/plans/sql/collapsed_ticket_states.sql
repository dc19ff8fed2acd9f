with coll as (
  select ticket_id, version_id, modified_dt, compensation_sum, losses_sum, provider_refund_sum, is_active, source from (
    select *, row_number() over (partition by ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source
                                 order by modified_dt, version_id) as rn
    from ticket_versions
  ) where rn = 1
)
select * from coll
