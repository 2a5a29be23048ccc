-- Every data record of the CSV exports as text, bound by its file's header.
WITH lines AS ${people_file_lines}, records AS (
    SELECT file_id, heads.fields AS header, lines.fields
    FROM lines JOIN lines AS heads USING (file_id)
    WHERE heads.line_no = 0 AND lines.line_no > 0
)
SELECT file_id,
       fields[list_position(header, 'CRASH_RECORD_ID')] AS crash_record_id,
       fields[list_position(header, 'CRASH_DATE')] AS crash_date,
       fields[list_position(header, 'AGE')] AS age,
       fields[list_position(header, 'SEX')] AS sex,
       fields[list_position(header, 'INJURY_CLASSIFICATION')] AS injury_classification,
       fields[list_position(header, 'SAFETY_EQUIPMENT')] AS safety_equipment,
       fields[list_position(header, 'AIRBAG_DEPLOYED')] AS airbag_deployed,
       fields[list_position(header, 'DRIVER_ACTION')] AS driver_action,
       fields[list_position(header, 'PHYSICAL_CONDITION')] AS physical_condition,
       fields[list_position(header, 'CELL_PHONE_USE')] AS cell_phone_use,
       fields[list_position(header, 'PERSON_ID')] AS person_id,
       fields[list_position(header, 'PERSON_TYPE')] AS person_type,
       fields[list_position(header, 'REMARKS')] AS remarks,
       len(fields) > len(header) AS is_long,
       list_contains(header, 'CRASH_DATE') AS needs_date
FROM records
