SELECT dealer_id, part_no, week_end, if(source = 'observed', order_qty, 0) AS order_qty, source = 'observed' AS observed
FROM weekly_panel
