SELECT coalesce(nullif(lower(regexp_replace(attack_family, '[^A-Za-z0-9]', '', 'g')), ''),
    'unknown')
        AS family_key,
    any_value(attack_family ORDER BY frequency DESC, attack_family) AS family_name,
    count(DISTINCT attack_family) AS n_spellings,
    count(*) FILTER (source_dataset = 'UNSW') AS n_unsw,
    count(*) FILTER (source_dataset = 'CICIDS') AS n_cic
FROM (SELECT *, count(*) OVER (PARTITION BY attack_family) AS frequency FROM unified_flows)
GROUP BY ALL
