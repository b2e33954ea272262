"""Runtime support for jobs: sessions, shared storage, retries and restartable runs."""
