-- Cleaned people before any cutoff, with the date that the cutoff compares.
SELECT crash_record_id,
       coalesce(age_no, -1) AS age,
       coalesce(nullif(sex, ''), 'No Data') AS sex,
       coalesce(nullif(injury_classification, ''), 'No Data') AS injury_classification,
       coalesce(nullif(safety_equipment, ''), 'No Data') AS safety_equipment,
       coalesce(nullif(airbag_deployed, ''), 'No Data') AS airbag_deployed,
       coalesce(nullif(driver_action, ''), 'No Data') AS driver_action,
       coalesce(nullif(physical_condition, ''), 'No Data') AS physical_condition,
       coalesce(nullif(cell_phone_use, ''), 'No Data') AS cell_phone_use,
       crash_date AS form_date
FROM ${typed_people}
