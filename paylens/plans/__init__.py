"""Query plans: functions of (spark, folder) that read the survey tables from
``folder`` and return the result DataFrame of one report or job."""
