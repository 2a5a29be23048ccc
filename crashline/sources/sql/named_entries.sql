-- The rows of `entries`, with the 56 positions of each entry as named columns.
SELECT
    entry[1] AS row_id, entry[2] AS guid, entry[3] AS meta1, entry[4] AS created_at, entry[5] AS meta2,
    entry[6] AS updated_at, entry[7] AS meta3, entry[8] AS meta4, entry[9] AS crash_record_id,
    entry[10] AS crash_date_est_i, entry[11] AS crash_date, entry[12] AS posted_speed_limit,
    entry[13] AS traffic_control_device, entry[14] AS device_condition, entry[15] AS weather_condition,
    entry[16] AS lighting_condition, entry[17] AS first_crash_type, entry[18] AS trafficway_type,
    entry[19] AS lane_cnt, entry[20] AS alignment, entry[21] AS roadway_surface_cond, entry[22] AS road_defect,
    entry[23] AS report_type, entry[24] AS crash_type, entry[25] AS intersection_related_i,
    entry[26] AS private_property_i, entry[27] AS hit_and_run_i, entry[28] AS damage,
    entry[29] AS date_police_notified, entry[30] AS prim_contributory_cause, entry[31] AS sec_contributory_cause,
    entry[32] AS street_no, entry[33] AS street_direction, entry[34] AS street_name,
    entry[35] AS beat_of_occurrence, entry[36] AS photos_taken_i, entry[37] AS statements_taken_i,
    entry[38] AS dooring_i, entry[39] AS work_zone_i, entry[40] AS work_zone_type, entry[41] AS workers_present_i,
    entry[42] AS num_units, entry[43] AS most_severe_injury, entry[44] AS injuries_total,
    entry[45] AS injuries_fatal, entry[46] AS injuries_incapacitating, entry[47] AS injuries_non_incapacitating,
    entry[48] AS injuries_reported_not_evident, entry[49] AS injuries_no_indication, entry[50] AS injuries_unknown,
    entry[51] AS crash_hour, entry[52] AS crash_day_of_week, entry[53] AS crash_month, entry[54] AS latitude,
    entry[55] AS longitude, entry[56] AS location,
    *
FROM entries
