WITH crash_events AS ${first_feed_crashes}, crash_people AS ${feed_people}
SELECT * FROM ${build_incidents}
