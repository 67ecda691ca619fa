"""Graph analyses of users, repositories and topics."""
