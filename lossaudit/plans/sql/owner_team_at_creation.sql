select ticket_id, owner_id, team_name, system_name, team_start_at from (
  select t.id as ticket_id, t.owner_id, a.team_name, a.system_name, a.team_start_at,
         row_number() over (partition by t.id order by a.team_start_at desc nulls last, a.team_name desc nulls last) as rn
  from tickets t left join agent_teams a on a.agent_id = t.owner_id and a.team_start_at <= t.created_dt
) where rn = 1
