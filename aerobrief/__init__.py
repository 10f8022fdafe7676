"""aerobrief: Spark jobs for aviation notices (NOTAMs), weather reports (METARs)
and the briefings built from them."""
