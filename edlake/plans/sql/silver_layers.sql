-- Intake manifest and rows to silver, the dimensions and the fact table,
-- as DuckDB common table expressions over the views intake_files and
-- encounter_intake. Queries append their own SELECT.
WITH
header_names AS (
    SELECT source_file, received_at,
           list_transform(string_split(header_line, ','),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN x[2:length(x) - 1] ELSE x END) AS names
    FROM intake_files
),
header_check AS (
    SELECT source_file, received_at,
           list_filter(['Patient Id', 'Patient Admission Date', 'Patient Admission Time', 'Merged',
                        'Patient Gender', 'Patient Age', 'Patient Race', 'Department Referral',
                        'Patient Admission Flag', 'Patient Satisfaction Score', 'Patient Waittime'],
                       lambda r: NOT list_contains(names, r)) AS missing_columns
    FROM header_names
),
valid_files AS (
    SELECT source_file, received_at FROM header_check WHERE len(missing_columns) = 0
),
scan AS (
    SELECT
        CASE WHEN e.patient_id IN ({na}) THEN NULL ELSE e.patient_id END AS patient_id,
        CASE WHEN e.patient_admission_date IN ({na}) THEN NULL ELSE e.patient_admission_date END AS admission_date,
        CASE WHEN e.patient_admission_time IN ({na}) THEN NULL ELSE e.patient_admission_time END AS admission_time,
        CASE WHEN e.merged IN ({na}) THEN NULL ELSE e.merged END AS merged_datetime,
        CASE WHEN e.patient_gender IN ({na}) THEN NULL ELSE e.patient_gender END AS gender,
        CASE WHEN e.patient_age IN ({na}) THEN NULL ELSE e.patient_age END AS age,
        CASE WHEN e.patient_race IN ({na}) THEN NULL ELSE e.patient_race END AS race,
        CASE WHEN e.department_referral IN ({na}) THEN NULL ELSE e.department_referral END AS department,
        CASE WHEN e.patient_admission_flag IN ({na}) THEN NULL ELSE e.patient_admission_flag END AS admitted_raw,
        CASE WHEN e.patient_satisfaction_score IN ({na}) THEN NULL ELSE e.patient_satisfaction_score END AS satisfaction_score,
        CASE WHEN e.patient_waittime IN ({na}) THEN NULL ELSE e.patient_waittime END AS wait_time_minutes,
        CASE WHEN e.intake_note IN ({na}) THEN NULL ELSE e.intake_note END AS intake_note,
        e.source_file,
        v.received_at
    FROM encounter_intake e JOIN valid_files v USING (source_file)
),
parsed AS (
    SELECT * REPLACE ({parse_merged} AS merged_datetime) FROM scan
),
deduplicated AS (
    SELECT patient_id, admission_date, admission_time, merged_datetime, gender, age, race, department,
           admitted_raw, satisfaction_score, wait_time_minutes, intake_note,
           first(source_file ORDER BY received_at, source_file) AS source_file,
           min(received_at) AS received_at
    FROM parsed
    GROUP BY ALL
),
typed AS (
    SELECT *,
        {parse_arrival} AS arrival_datetime,
        CASE WHEN regexp_full_match({trim_age}, '{decimal}') THEN TRY_CAST({trim_age} AS DOUBLE) END AS age_d,
        CASE WHEN regexp_full_match({trim_wait}, '{decimal}') THEN TRY_CAST({trim_wait} AS DOUBLE) END AS wait_d,
        CASE WHEN regexp_full_match({trim_sat}, '{decimal}') THEN TRY_CAST({trim_sat} AS DOUBLE) END AS sat_d,
        CASE WHEN lower({trim_flag}) IN ('admission', '1', 'true', 'yes') THEN 1
             WHEN lower({trim_flag}) IN ('not admission', '0', 'false', 'no') THEN 0 END AS admitted
    FROM deduplicated
),
checked AS (
    SELECT *,
        (age_d IS NOT NULL AND (age_d < 0 OR age_d > 120)) AS bad_age,
        (wait_d IS NOT NULL AND wait_d < 0) AS bad_wait,
        (sat_d IS NOT NULL AND (sat_d < 0 OR sat_d > 10)) AS bad_sat,
        coalesce(merged_datetime, arrival_datetime) AS event_datetime
    FROM typed
),
silver AS (
    SELECT patient_id, admission_date, admission_time, merged_datetime,
           coalesce({trim_gender}, 'nan') AS gender, age_d AS age,
           coalesce({trim_race}, 'nan') AS race, coalesce({trim_department}, 'nan') AS department,
           sat_d AS satisfaction_score, wait_d AS wait_time_minutes, intake_note, source_file,
           arrival_datetime, event_datetime,
           CAST(event_datetime AS DATE) AS event_date,
           CAST(hour(event_datetime) AS INTEGER) AS event_hour,
           CAST(isodow(event_datetime) - 1 AS INTEGER) AS event_dayofweek,
           CAST(month(event_datetime) AS INTEGER) AS event_month,
           CAST(admitted AS INTEGER) AS admitted
    FROM checked
    WHERE NOT (bad_age OR bad_wait OR bad_sat)
),
dim_department AS (
    SELECT CAST(row_number() OVER (ORDER BY department) AS BIGINT) AS department_id, department
    FROM (SELECT DISTINCT department FROM silver
          WHERE department IS NOT NULL AND lower(trim(department)) <> 'nan')
),
fact AS (
    SELECT s.patient_id, s.event_date AS date_id, d.department_id, s.department, s.gender, s.race,
           s.age, s.wait_time_minutes, s.satisfaction_score, s.event_hour, s.event_dayofweek,
           s.event_month, s.admitted
    FROM silver s LEFT JOIN dim_department d ON s.department = d.department
),
gold_daily AS (
    SELECT date_id AS event_date, count(*) AS total_encounters,
           avg(wait_time_minutes) AS avg_wait_time_minutes,
           avg(satisfaction_score) AS avg_satisfaction_score, avg(admitted) AS admission_rate
    FROM fact GROUP BY date_id
),
gold_departments AS (
    SELECT department_id, department, count(*) AS total_encounters,
           avg(wait_time_minutes) AS avg_wait_time_minutes,
           avg(satisfaction_score) AS avg_satisfaction_score, avg(admitted) AS admission_rate
    FROM fact GROUP BY department_id, department
),
training AS (
    SELECT age, gender, race, department_id, event_hour, event_dayofweek, wait_time_minutes, admitted
    FROM fact WHERE admitted IS NOT NULL
),
stand_in AS (
    SELECT least(coalesce(wait_time_minutes, 0), 100) / 100.0 AS score, admitted,
           CASE WHEN least(coalesce(wait_time_minutes, 0), 100) / 100.0 >= 0.5 THEN 1 ELSE 0 END AS prediction
    FROM training
)
