-- Row counts of every raw extract, repeats included, largest first.
SELECT table_name, records FROM (
    SELECT 'po_headers' AS table_name, COUNT(*) AS records FROM po_headers
    UNION ALL SELECT 'po_lines', COUNT(*) FROM po_lines
    UNION ALL SELECT 'po_schedule_lines', COUNT(*) FROM po_schedule_lines
    UNION ALL SELECT 'supplier_accounts', COUNT(*) FROM supplier_accounts
    UNION ALL SELECT 'vendor_feed', COUNT(*) FROM vendor_feed
    UNION ALL SELECT 'fx_rates', COUNT(*) FROM fx_rates
    UNION ALL SELECT 'freight_quotes', COUNT(*) FROM freight_quotes
    UNION ALL SELECT 'stock_positions', COUNT(*) FROM stock_positions
    UNION ALL SELECT 'goods_movements', COUNT(*) FROM goods_movements
    UNION ALL SELECT 'inspection_lots', COUNT(*) FROM inspection_lots
    UNION ALL SELECT 'planned_orders', COUNT(*) FROM planned_orders
    UNION ALL SELECT 'chat_messages', COUNT(*) FROM chat_messages
) AS counts
ORDER BY records DESC, table_name
