SELECT admission_id, hospital_id, count(*) AS num_results, count(*) FILTER (abnormal_flag <> 'Normal') AS abnormal_labs,
    count(*) FILTER (abnormal_flag IS NULL) AS unflagged_results
FROM (SELECT DISTINCT * FROM lab_results) JOIN admissions USING (admission_id)
GROUP BY ALL
