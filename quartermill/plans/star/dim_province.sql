WITH labour AS (SELECT DISTINCT territory_id, province, true AS seen FROM labour_reports),
industry AS (SELECT DISTINCT territory_id, province, true AS seen FROM industry_reports),
gdp AS (SELECT DISTINCT territory_id, province, true AS seen FROM gdp_reports)
SELECT
    territory_id, province, province_no,
    province_no IS NOT NULL AS is_official,
    labour.seen IS NOT NULL AS has_labour,
    industry.seen IS NOT NULL AS has_industry,
    gdp.seen IS NOT NULL AS has_gdp
FROM provinces
FULL JOIN labour USING (territory_id, province)
FULL JOIN industry USING (territory_id, province)
FULL JOIN gdp USING (territory_id, province)
