"""DataFrame operators: functions from DataFrame to DataFrame that only build a plan."""
