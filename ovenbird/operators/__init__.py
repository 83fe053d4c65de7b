"""DataFrame-to-DataFrame steps shared by the jobs and reports."""
