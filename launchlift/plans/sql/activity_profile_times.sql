-- Reference SQL (DuckDB) for activity_profile_times; runs after the shared CTE chain.
SELECT ma.activity_id, ma.entity_id,
       CASE WHEN ma.is_program THEN ct.profile_id END AS profile_id,
       own_e.created_at AS profile_created_at, own_a.activated_at AS profile_activated_at,
       ec.main_profile_id, main_e.created_at AS main_created_at, main_a.activated_at AS main_activated_at,
       coalesce(ma.requested_at >= TIMESTAMP '2025-08-04 00:00:00', false) AS requested_after_launch,
       coalesce(ec.signup_after_launch, false) AS signup_after_launch
FROM ma
JOIN users u ON u.entity_id = ma.entity_id
LEFT JOIN ct ON ct.activity_id = ma.activity_id
LEFT JOIN eb own_e ON own_e.profile_id = CASE WHEN ma.is_program THEN ct.profile_id END
LEFT JOIN pfa own_a ON own_a.profile_id = CASE WHEN ma.is_program THEN ct.profile_id END
LEFT JOIN ec ON ec.entity_id = ma.entity_id
LEFT JOIN eb main_e ON main_e.profile_id = ec.main_profile_id
LEFT JOIN pfa main_a ON main_a.profile_id = ec.main_profile_id
