"""Runtime utilities shared by all jobs: sessions, scratch space, file access and reporting."""
