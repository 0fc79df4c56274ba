-- uses: superseded_trades_delete
SELECT * FROM superseded_trades_delete
