SELECT binary_label, if(binary_label = 0, 'Normal', 'Attack') AS class_name, count(*) AS n_flows
FROM unified_flows
GROUP BY ALL
