"""The student-survey configuration of the library: rules, analyses and jobs."""
