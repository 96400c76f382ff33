WITH {{silver_layer}}, {{gold_layer}}, {{check_results}}
SELECT * FROM business_rule_results
