"""The store of daily facts and monthly metrics, with its load pipeline and SQL interface."""
