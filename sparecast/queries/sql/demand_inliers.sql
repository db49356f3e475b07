SELECT dealer_id, part_no, order_date, order_qty FROM inlier_days
