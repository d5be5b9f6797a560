"""Jobs for the raw staff feed and the staff dimension."""

# Natural key. A transfer or name change alters it and therefore creates a new dimension member.
MEMBER_KEY = ["last_name", "first_name", "home_organization"]
