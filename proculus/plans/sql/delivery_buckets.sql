-- Orders by days to delivery for each cycle-time row.
SELECT vendor_id, vendor_name, within_7_days, within_8_14_days, within_15_30_days, over_30_days FROM ({{po_cycle_time}}) AS c
