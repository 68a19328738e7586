"""Hospital information system code values used by the reports."""

# is_valid values for active and soft-deleted rows.
LIVE = 1
DELETED = 0

# Outpatient visits: the visit_type excluded from all reports, the reg_flag of a new patient and the
# confirm_status of a visit that ended with a prescription.
UNREPORTED_VISIT_TYPE = 3
NEW_REGISTRATION = 1
PRESCRIBED = 2

# Patient documents: the profile_type of a discharge summary, and two values of profile_status.
DISCHARGE_SUMMARY = 16
DRAFT = 1
FINISHED = 2

# Replication catalog: the scope_id of the column lists that apply to the whole network.
NETWORK_SCOPE = 100

# Terminal statuses of a task or job.
SUCCEEDED = "succeeded"
SKIPPED = "skipped"
FAILED = "failed"
