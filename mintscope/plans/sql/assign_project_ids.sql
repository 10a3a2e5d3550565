{{numbered_projects}}
