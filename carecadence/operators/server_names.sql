-- Each distinct source with the first host label of an https URL under the
-- service domain, otherwise the source unchanged.
SELECT source,
       CASE WHEN regexp_matches(source, '^https://[^.]+\.{source_domain_re}')
            THEN regexp_extract(source, '^https://([^.]+)\.{source_domain_re}', 1)
            ELSE source END AS server_name
FROM (SELECT DISTINCT source FROM observations)
