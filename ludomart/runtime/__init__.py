"""The session, the file system and the shared working space that everything else runs on."""
