-- uses: unknown_members
SELECT rss_trade_sk, src_last_update_dt,
       coalesce((SELECT min(member_id) FROM ref_data WHERE ref_type = 'SECURITY' AND member_cd = src_security_id),
                (SELECT member_id FROM unknown_members WHERE member_role = 'security')) AS rss_security_id,
       coalesce((SELECT min(member_id) FROM ref_data
                 WHERE ref_type = 'SALESPERSON' AND member_cd = src_assigned_to_salesperson_id),
                (SELECT member_id FROM unknown_members WHERE member_role = 'salesperson')) AS rss_sales_person_id
FROM landing_lake
WHERE error_cd = '0'
