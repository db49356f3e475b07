SELECT dealer_id, part_no, pareto_class AS abc_class, fms_class, pareto_type AS part_type
FROM classified_parts
