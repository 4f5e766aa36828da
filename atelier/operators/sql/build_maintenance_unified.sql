{{maintenance_unified}}
