-- uses: care_gaps, utilization_mart
SELECT g.*, ed_visits_12mo, ip_admissions_12mo, preventable_ed_visits_12mo, is_ed_high_utilizer,
       utilization_tier,
       CASE WHEN g.age_years < 35 THEN '<35'
            WHEN g.age_years < 50 THEN '35–49'
            WHEN g.age_years < 65 THEN '50–64'
            WHEN g.age_years < 75 THEN '65–74'
            ELSE '75+' END AS age_band
FROM care_gaps g JOIN utilization_mart USING (patient_id)
