"""What every layer needs from the cluster: a session, its file systems and its shared folder."""
