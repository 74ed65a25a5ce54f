SELECT area_a, model_a, area_b, model_b, n_shared / n_either AS similarity
FROM model_overlaps
WHERE (area_a, model_a) < (area_b, model_b) AND 10 * n_shared >= 7 * n_either
