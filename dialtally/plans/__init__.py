"""The six management reports, and the job that validates the inputs and publishes the reports."""
