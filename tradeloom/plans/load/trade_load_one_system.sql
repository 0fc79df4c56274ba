-- uses: trade_load_all_systems
SELECT * FROM trade_load_all_systems WHERE src_system_cd = 'TOME'
