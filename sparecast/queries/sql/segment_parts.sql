SELECT dealer_id, part_no, quantile_class AS abc_class, fms_class, quantile_type AS part_type
FROM classified_parts
